"""fleetwise: Spark jobs for rental-fleet tables.

Audits keys and business rules, admits new lifecycle rows in order or in
batches, onboards staff and cars, settles returns, allocates cars to pending
bookings and reports revenue by period and office.
"""

__version__ = "0.1.0"
