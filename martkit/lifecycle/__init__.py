"""Tour and supplier lifecycle stages derived from change logs."""
