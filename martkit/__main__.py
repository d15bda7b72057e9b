from martkit.cli import main

raise SystemExit(main())
