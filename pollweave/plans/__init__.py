"""End-to-end jobs. Each takes its inputs and a destination folder, and writes its tables to named subfolders."""
