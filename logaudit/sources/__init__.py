"""Log files as tables: text lines, gzip archives, JSON values, JSON arrays and their framing."""
