"""DataFrame transforms that work on any table; they compose with ``DataFrame.transform``."""
