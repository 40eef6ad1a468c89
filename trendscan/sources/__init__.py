"""Schemas, table readers, landed-response decoders and the bar store."""
