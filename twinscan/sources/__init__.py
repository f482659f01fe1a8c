"""Sources: the upload feed, hand-in files and folders of files."""
