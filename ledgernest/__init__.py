"""ledgernest: nest flat banking records into customer documents with Spark.

Customers, their accounts and their postal addresses arrive as flat tables keyed
by ``customerId``. ledgernest turns them into two nested outputs:

* the **account summary**: every customer row with the ordered array of its
  accounts and the count, total and average balance;
* the **customer document**: the stored summary without the statistics, plus
  the ordered array of the customer's parsed postal addresses.

Everything is expressed with DataFrame operations, so Catalyst plans it and the
work is spread over the cluster: one grouped aggregation per child table and
one left join per output, no per-customer jobs and no data gathered on the Spark driver.

Subpackages:

* ``sources``   -- reading the record tables, the raw CSV drop, Parquet output
* ``functions`` -- column expressions (address grammar, checked sums, keys)
* ``operators`` -- nesting, statistics, substring key matching, data checks,
                   profiles and reports
* ``plans``     -- the summary, document and publishing pipelines
* ``streaming`` -- incremental versions of the pipelines
"""

__version__ = "0.1.0"
