WITH ${shared/traffic}
SELECT file_name, line_no, if(reject_reason IS NULL, phone, NULL) AS phone, if(reject_reason IS NULL, up, NULL) AS up_bytes,
       if(reject_reason IS NULL, down, NULL) AS down_bytes, reject_reason
FROM traffic_lines
