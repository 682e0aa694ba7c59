from waitmart.cli import main

raise SystemExit(main())
