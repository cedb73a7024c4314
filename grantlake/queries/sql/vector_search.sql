SELECT * EXCLUDE (metric) FROM vector_rankings WHERE metric = 'cosine'
