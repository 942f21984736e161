"""PySpark back-office jobs for insurance commissions.

The package is layered; each layer depends only on those listed above it:

- ``functions``: column expressions.
- ``sources``: table schemas, feed layouts, and input and output locations.
- ``operators``: generic DataFrame transformations with no insurance-specific logic.
- ``plans``: reports, checks and jobs, grouped by business area.
- ``streaming``: jobs that update a table incrementally as files arrive.
"""

__version__ = "0.1.0"
