"""Sources: typed table readers, the current upload listing, checksum
manifests and CSV loaders."""
