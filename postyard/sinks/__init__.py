"""Table writers. Nothing here overwrites a table it is reading: replacements go to a
new version folder, and readers pick the newest committed version."""
