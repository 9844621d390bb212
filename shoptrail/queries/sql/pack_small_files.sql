SELECT path, octet_length(content) AS byte_length, sha256(content) AS sha256
FROM small_files WHERE string_split(path, '/')[-1][1] NOT IN ('_', '.')
