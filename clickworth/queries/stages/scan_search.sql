FROM search_export WHERE {{in_window}}
