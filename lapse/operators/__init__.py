"""DataFrame -> DataFrame operators over domain records, pages, checks and edits."""
