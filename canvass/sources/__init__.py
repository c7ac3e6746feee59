"""I/O for input tables, delivered files, intermediate results and published outputs."""
