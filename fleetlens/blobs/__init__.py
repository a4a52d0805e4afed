"""Transfer of binary objects (blobs) between a table and a folder of files."""
