"""Training-data operators over text documents: tokens, duplicates, quality, toxicity, packing, pages."""
