"""Campaign-response analytics on Spark: subscription rates, segment verdicts and reports for
outbound bank-marketing contacts, written as lazy DataFrame plans."""

__version__ = "0.1.0"
