SELECT file_path, line_no, feed, shard, line_text, reason FROM ${current_lines}
WHERE reason != 'blank'
