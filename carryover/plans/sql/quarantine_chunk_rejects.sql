SELECT * FROM ${vetted_chunk_lines} WHERE reason != 'blank'
