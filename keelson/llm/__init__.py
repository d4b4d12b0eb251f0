"""Jobs that prepare text corpora for language-model training: repeated passages, near copies,
tokens, toxicity, benchmark overlap, languages, quoted mail, quality rules and web archives."""
