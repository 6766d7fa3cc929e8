"""Entry points that connect sources, operators and sinks. All paths are passed as arguments."""
