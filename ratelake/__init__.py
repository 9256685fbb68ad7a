"""ratelake: negotiated-rate transparency files as Spark tables.

Health plans publish their in-network rates as very large JSON documents.
This package turns split documents (a header plus NDJSON lines per top-level
array) into a linked table of roots, listed services, bundles, rates, prices,
provider groups, providers and tax ids, checks every line on the way, and
offers the analyses a data team runs on top of that table.

Every step is a DataFrame transformation: JSON is parsed into Spark's
``variant`` type by built-in expressions, nested arrays are unnested with
generators and higher-order functions, and the selection of services and
provider groups is expressed as joins that Catalyst and AQE plan.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
