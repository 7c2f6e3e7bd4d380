"""Readers and writers: input tables, landing files and the layer stores."""
