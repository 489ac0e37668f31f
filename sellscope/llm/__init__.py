"""Training-data operations: de-duplication, language, licences, formatting, tokens, search, packing and mixing."""
