"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface, and the job that
applies it to the tables ``documents``, ``benchmark``, ``labels``,
``embeddings`` or ``conversations``. Nothing else in the library imports this
package.
"""
