SELECT unnest(['01. Created', '02. Pre-Activated', '03. Activated', '04. Dormant', '05. Churned']) AS stage
