"""DataFrame-to-DataFrame operators over catalogue records, files, logs and the public copy."""
