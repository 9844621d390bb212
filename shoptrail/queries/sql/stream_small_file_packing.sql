-- The query adds the name of each file's pack, which depends on the batch it came in.
${pack_small_files}
