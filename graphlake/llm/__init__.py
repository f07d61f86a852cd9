"""Text corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Every operator takes a DataFrame and reads only its documented columns, so extra columns never
collide with its internal ones. Operators that filter documents return all columns unchanged.
"""
