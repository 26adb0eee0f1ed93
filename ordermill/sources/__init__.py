"""Order data sources: URLs, ZIP archives, folders of JSON files and an unpacked feed."""
