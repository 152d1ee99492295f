"""``python -m flatlens <job> ...`` runs one of the jobs in :mod:`flatlens.plans.jobs`."""

from flatlens.plans.jobs import main

main()
