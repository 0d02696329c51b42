"""DataFrame-to-DataFrame operators of the analysis. They start no job unless documented."""
