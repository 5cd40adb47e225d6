"""Web archives (WARC 1.1, ISO 28500).

`fetches` converts fetched pages to records, `archives` reads and writes WARC files, and `captures` joins the
records of each fetch into one nested row.
"""
