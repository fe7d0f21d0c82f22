"""Landing zone I/O: file listings, file readers, the landing tree writer and sample feeds."""
