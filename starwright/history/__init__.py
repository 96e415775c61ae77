"""Jobs that track row history across loads: versions, changes, corrections and restatements."""
