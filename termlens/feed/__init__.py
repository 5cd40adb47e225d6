"""The change feed of late-arriving, updated and new log rows, and three strategies for merging it into the log."""
