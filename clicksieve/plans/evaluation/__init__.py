"""Jobs that evaluate models using their scores on holdout clicks."""
