"""DataFrame transformations for cleaning, splitting, evaluation and auditing."""
