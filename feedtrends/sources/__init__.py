"""Readers and writers: topic envelopes, feed files, lexicons, Avro and text datasets."""
