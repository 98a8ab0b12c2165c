"""Table layouts and multi-stage plans: versioned tables, the lake, serving, the run."""
