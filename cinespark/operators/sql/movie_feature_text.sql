SELECT position, id, feature_text FROM documents
