"""Readers and writers: the fact table, raw CSV exports, JDBC, score files,
namespace slices and the model store."""
