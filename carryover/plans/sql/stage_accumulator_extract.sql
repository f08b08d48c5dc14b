SELECT * EXCLUDE (file_path, line_no) REPLACE (
    translate(applytime, 'TZ', '') AS applytime, translate(expiretime, 'TZ', '') AS expiretime)
FROM ${accumulator_records}
