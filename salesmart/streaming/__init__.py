"""Structured Streaming jobs over arriving export files and staging rows.

Export files land in a folder as Parquet files, one per arrival (all export
files written at the same time), with each record's file name, the file's
header and modification time, and its 50 fields as text. Every job keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off,
and writes each micro-batch to a folder named by the batch id: a batch that is
replayed after a failure overwrites its own output, so each file counts once.
"""
