from hemline.cli import main

raise SystemExit(main())
