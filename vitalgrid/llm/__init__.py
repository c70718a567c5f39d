"""Operators that prepare a text corpus for training language models.

Every operator takes and returns DataFrames; ``jobs.py`` holds the runnable
queries over a folder of tables.  Nothing else in the library imports this
package.
"""
