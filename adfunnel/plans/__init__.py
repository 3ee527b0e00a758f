"""Jobs: each function reads the source tables below a folder and returns the
result as a DataFrame (writing tables first where the job is a sink)."""
