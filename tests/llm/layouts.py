"""Pages in many layouts, made up for the tests. A § begins each block of text that belongs to the article."""

PAGES = [
    "<div id='wrap'><ul id='mainnav'><li><a href='/'>Home</a><li><a href='/a'>Archive</a></ul><h1>§The bridge is open again</h1><p>§After two years of work the old bridge over the river carries carts and people again.<p>§The town paid for the stone, and the masons gave a week of labour.</div>",
    "<body><div class='page'><div class='hd'><a href='/'>Village Post</a></div><div class='txt'><h2>§How to store apples</h2><p>§Keep them cool and dark, and never let one apple touch another.</p><p>§Check the boxes once a week.</p></div><div class='disqus-thread'><h4>2 comments</h4><p>Anna says: great post, thanks!</p><p>Reply</p></div></div>",
    "<table width='100%'><tr><td class='left'><a href='a'>Home</a><br><a href='b'>News</a></td><td>§The ferry will not run on Sunday because the crew mends the landing stage.<br><br>§Travellers can take the road along the lake.</td></tr></table><div class='copyright'>Copyright 2019. All rights reserved.</div>",
    "<header class='site-header'><a class='logo'>Kitchen Notes</a><nav><a>Recipes</a><a>About us</a></nav></header><div class='entry-content'><h1>§Bean soup</h1><ul><li>§two cups of white beans</li><li>§one onion and a little oil</li></ul><p>§Soak the beans overnight, then boil them until they are soft.</p></div><footer>Privacy policy</footer>",
    "<div class='container'><div class='row'><div class='col-md-8'><h1>§A short walk in the hills</h1><p>§The path starts behind the church and climbs slowly through the woods.</p><blockquote>§Nobody hurries here.</blockquote></div><div class='col-md-4 widget-area'><h3>Popular posts</h3><ul><li><a>Five lakes</a></li><li><a>Winter roads</a></li></ul></div></div></div>",
    "<div class='cookie-bar'><p>We use cookies to improve your experience. Accept all</p><button>Accept</button></div><main><h1>§Night trains return</h1><p>§Three lines will run again from spring, the railway said on Monday.</p><p>§Tickets are sold from March.</p></main>",
    "<div id='masthead'><h2>The Daily Letter</h2></div><div id='story-text'><p>§The library bought four hundred books this year, most of them for children.</p><div class='advertisement'><a>Buy now and save! Free shipping today only</a></div><p>§It also mended the roof, which had leaked since autumn.</p></div><div id='colophon'>Terms of use</div>",
    "<section class='post-full'><h1>§Why bees dance</h1><p>§A bee that has found flowers tells the others where they are by a dance.</p><h2>§The angle</h2><p>§The line of the dance shows the way against the sun.</p></section><section class='related-posts'><h3>You may also like</h3><a>Why ants march</a></section>",
    "<div class='topbar'><a>Log in</a> <a>Register</a></div><div class='wiki-body'><h1>§Salt road</h1><p>§The salt road was a trade route between the coast and the inland towns.</p><table><tr><td>§Length</td><td>§ninety miles</td></tr></table></div><div class='newsletter-box'><p>Subscribe to our newsletter</p><input><button>Sign up</button></div>",
    "<article class='h-entry'><h1>§Notes from the harbour</h1><p>§The wind was strong, and only two boats went out before noon.</p></article><ol class='commentlist'><li><b>Guest</b><p>I agree with you, great read</p><a>Reply</a></li><li><b>Kim</b><p>Thanks for this post!</p><a>Reply</a></li></ol>",
    "<body><p>§This page has no frame at all, only the text that somebody typed one evening.</p><p>§It tells of a dog that found its way home over three hills and a river.</p></body>",
    "<div class='breadcrumbs'><a>Home</a> / <a>Guides</a></div><div class='guide'><h1>§Sharpen a knife</h1><ol><li>§Wet the stone and lay it on a cloth.</li><li>§Draw the blade over it at a low angle.</li></ol><p>§Test the edge on paper.</p></div><div class='share-buttons'><a>Share</a> <a>Tweet</a></div>",
    "<div id='outer'><div id='inner'><h1>§New wells for the valley</h1><p>§Engineers drilled nine wells in the dry part of the valley last month.</p><p>§Water now reaches every farm.</p></div></div><aside><h3>Trending</h3><a>Rain at last</a></aside><footer><p>Contact us</p></footer>",
    "<nav class='menu-main'><ul><li><a>Start</a></li><li><a>Products</a></li><li><a>Contact</a></li></ul></nav><div class='blog-single'><h1>§Our new oven</h1><p>§It took six people to carry the oven into the bakery, and one door had to go.</p></div><div id='respond'><h3>Leave a reply</h3><form><label>Your name</label><input><button>Post comment</button></form></div>",
    "<div class='mw-body'><p>§The heron is a large bird that stands still in shallow water and waits for fish.</p><h2>§Nest</h2><p>§Herons nest in tall trees, often many pairs together.</p></div><div class='catlinks'><a>Birds</a> <a>Rivers</a></div>",
    "<div class='gdpr-modal'><div>By continuing you agree to our terms and privacy policy</div><button>Accept</button></div><div class='text-column'><h2>§Old maps</h2><p>§The archive holds maps that show streets which no longer exist.</p></div><div class='sponsored-links'><a>Best price on maps, order now</a></div>",
    "<main id='app'><div class='prose'><h1>§Growing mint</h1><p>§Mint grows almost anywhere, and that is the trouble with it.</p><p>§Plant it in a pot, or it will take the whole bed.</p></div><div class='reader-comments'><div><b>Lee</b><p>thanks, this was a great help</p></div></div></main>",
    "<div class='header-top'><p>Welcome to our site</p></div><div class='news-item'><h1>§Market moves to the square</h1><p>§From next week the market stands on the square and no longer by the gate.</p><pre>§Mon Wed Sat</pre></div><div class='footer-menu'><a>Imprint</a><a>Sitemap</a></div>",
    "<center><h1>§My page about kites</h1><p>§I have built kites since I was six, and this is how I do it.</p><p>§Take two thin sticks and tie them to a cross.</p></center><form action='/search'><input><button>Search</button></form>",
    "<div class='l-page'><div class='l-main'><h1>§Choir looks for voices</h1><p>§The choir meets on Thursdays in the school hall and needs two more tenors.</p></div><div class='l-side sidebar'><h3>Latest news</h3><p>More articles</p></div></div>",
    "<section id='lesson'><h2>§Lesson four</h2><p>§Today we learn how to ask for the way and how to thank someone.</p><p>§Read each sentence aloud.</p></section><div class='pagination'><a>Previous</a> <a>Next</a></div>",
    "<article><header><h1>§The last lamp lighter</h1></header><p>§Every evening he walked the same forty streets with a ladder and a flame.</p><div class='promo-box'><p>Subscribe today and save, limited offer</p></div><p>§When the cables came he kept the ladder.</p></article>",
    "<div class='alert alert-info'>This site uses cookies</div><div class='detail'><h1>§Road closed until May</h1><p>§The road between the mill and the station is closed while the drains are renewed.</p></div><footer class='legal'>All rights reserved</footer>",
    "<ul class='nav-tabs'><li><a>Overview</a></li><li><a>Reviews</a></li></ul><div class='readable'><p>§The museum shows tools that farmers made themselves during long winters.</p><p>§Children may try most of them.</p></div><div class='user-feedback comments'><p>Guest wrote: I like this</p><p>5 likes</p></div>",
    "<div class='js-paywall overlay'><p>Sign up to read more</p></div><main class='longform'><h1>§A year on the island</h1><p>§We arrived in March with two goats, some books and far too many shoes.</p><p>§By June the shoes were gone.</p></main>",
    "<div id='page'><div id='head'><a>Club news</a></div><div id='body'><h1>§We won at last</h1><p>§After eleven games without a win the team scored three times in the second half.</p></div><div id='adsense-right'><p>Discount shoes, click here</p></div></div>",
    "<div class='document'><h1>§Setting the clock</h1><p>§Hold the left button until the hour blinks, then turn the wheel.</p><h2>§If it stops</h2><p>§Change the battery and set the clock again.</p></div><div class='toc'><a>Setting</a> <a>Battery</a></div>",
    "<div class='social-follow'><a>Follow us</a></div><section class='interview'><h1>§I never liked the sea</h1><p>§You have sailed for thirty years. Did you always want to?</p><p>§Not at all, my brother did, and somebody had to hold the rope.</p></section><section class='most-read'><h3>Most read</h3><a>Storm warning</a></section>",
    "<td class='maintext'><h1>§Frost in April</h1><p>§Growers lit small fires between the trees to save the blossom.</p><p>§Most of it lived.</p></td><td class='rightcol ads'><a>Buy now</a></td>",
    "<div class='site'><div class='site-nav'><a>Home</a><a>Blog</a></div><div class='site-story'><p>§She opened the letter only after supper, when the house was quiet.</p><p>§It held a key and nothing else.</p></div><div class='tag-cloud tags'><a>letters</a> <a>keys</a></div></div>",
    "<div class='post'><h1>§Paint that lasts</h1><p>§Lime paint breathes, so walls stay dry below it.</p><p>§Mix it thin and brush on three coats.</p></div><div id='replies'><div class='reply'><b>Sam</b><p>posted by Sam 3 hours ago: does it work on wood?</p></div></div>",
    "<noscript>Turn on scripts</noscript><div data-x='1'><h1>§Small print shop closes</h1><p>§The press in the back room had run since 1931 and never missed a Friday.</p><p>§Its last job was a wedding card.</p></div><div class='powered-by footer'>Powered by old code</div>",
]
