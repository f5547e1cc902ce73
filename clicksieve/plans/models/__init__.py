"""Jobs that train, compare, explain and apply the install classifiers."""
