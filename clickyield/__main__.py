from clickyield.cli import main

raise SystemExit(main())
