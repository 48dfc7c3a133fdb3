"""Training-data operators: filters, deduplication, search, tokens and packing over document tables.

Each module holds one operator with a general interface and the job that
applies it to a folder of tables.  No other part of the library imports this
package.
"""
