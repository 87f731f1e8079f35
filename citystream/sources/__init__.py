"""Readers, record decoders and sinks at the edges of every job."""
