FROM {{stream_search_buckets}} WHERE {{in_window}}
