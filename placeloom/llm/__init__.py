"""Text preprocessing for LLM training: filtering, deduplication, tokenization, packing, search.

Operators read only the columns they need, so extra input columns never cause name collisions.
Columns listed in an operator's `carry` argument are passed through to its output. See this
package's README.md.
"""

from placeloom.session import register_pickle_by_value

register_pickle_by_value(__name__)
