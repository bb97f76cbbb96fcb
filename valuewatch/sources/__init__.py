"""Data I/O: table schemas, raw file formats, shared file system access and table storage."""
