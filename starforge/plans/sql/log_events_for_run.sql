SELECT * FROM log_events WHERE starts_with(file_path, 'log_data/2018/11/2018-11-15-12')
