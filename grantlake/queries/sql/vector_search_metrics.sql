SELECT * FROM vector_rankings WHERE metric <> 'cosine'
