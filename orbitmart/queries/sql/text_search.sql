SELECT search_id, id, matched FROM search_hits
