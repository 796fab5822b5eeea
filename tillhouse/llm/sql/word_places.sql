SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
    unnest(range(1, len(words) + 1)) AS place
FROM $document_words
