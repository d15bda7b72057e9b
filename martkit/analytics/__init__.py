"""Booking, supply and customer analytics built on the marts."""
