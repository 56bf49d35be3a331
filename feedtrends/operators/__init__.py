"""DataFrame-to-DataFrame operators: decoding, trends, metrics, social and archive jobs."""
