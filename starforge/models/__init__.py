"""Star-schema builders: pure DataFrame -> DataFrame functions."""
