${blacklist}
