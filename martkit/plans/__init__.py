"""Jobs built from the operators: clean, normalise, load, verify, reports."""
