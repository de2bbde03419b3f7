"""Input tables, topic readers and the stored tables written by jobs."""
