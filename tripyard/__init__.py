"""tripyard: bike-share trip analytics on Spark.

Checks landing files for the 13 required raw trip columns, repairs station
details, builds a trip star schema (fact plus station, rider-type and bike-type
dimensions), checks its quality, publishes it, and answers ridership questions
over it. Every step is a DataFrame transformation, so Spark plans, partitions
and shuffles the work.
"""

__version__ = "0.1.0"
