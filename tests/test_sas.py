"""The SAS reader's distribution and schema mapping, with an injected decoder.

No SAS file or writer is available, so the decoder here reads small CSV files
made up for the test; the default decoder is ``pandas.read_sas``.
"""

import pandas as pd

from starforge.sources.sas import scan_sas
from starforge.specs import schema


def csv_decoder(path, chunk_rows):
    local = path[len("file:") :] if path.startswith("file:") else path
    yield from pd.read_csv(local, chunksize=chunk_rows)


def test_every_file_decoded_once_with_declared_columns(spark, tmp_dir):
    for i in range(5):
        # Made-up records: ids and a code; file 3 lacks the code column.
        cols = "cicid" if i == 3 else "cicid,i94port"
        rows = "\n".join(f"{i * 10 + j}.0" + ("" if i == 3 else f",P{j}") for j in range(3))
        with open(f"{tmp_dir}/part{i}.sas7bdat", "w") as f:
            f.write(cols + "\n" + rows + "\n")
    sch = schema("cicid DOUBLE, i94port STRING, source_file STRING")
    df = scan_sas(spark, f"{tmp_dir}/*.sas7bdat", sch, chunk_rows=2, decoder=csv_decoder)
    rows = df.collect()
    assert len(rows) == 15
    assert sorted(r["cicid"] for r in rows) == sorted(float(i * 10 + j) for i in range(5) for j in range(3))
    assert {r["source_file"].rsplit("/", 1)[-1] for r in rows} == {f"part{i}.sas7bdat" for i in range(5)}
    assert all(r["i94port"] is None for r in rows if r["source_file"].endswith("part3.sas7bdat"))
    assert df.columns == ["cicid", "i94port", "source_file"]
